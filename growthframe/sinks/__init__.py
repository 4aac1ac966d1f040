"""Output sinks. All writers are idempotent: rerunning after an interruption produces the same output."""
