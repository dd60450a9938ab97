"""Pipeline entry points that orchestrate multiple loads and can resume after an interruption."""
