"""Row-level building blocks: column expressions and the array arithmetic that runs inside tasks."""
