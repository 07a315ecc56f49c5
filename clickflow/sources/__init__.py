"""Readers and typing of the raw inputs: action log, users, tasks, ad clicks."""
