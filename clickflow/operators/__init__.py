"""DataFrame-to-DataFrame operators of the session and ad-click jobs."""
