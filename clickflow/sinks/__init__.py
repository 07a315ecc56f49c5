"""Table sinks of the jobs: task-tagged result tables and epoch-logged ad tables."""
