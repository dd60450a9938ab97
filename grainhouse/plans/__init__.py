"""The warehouse's subject areas.

Each has `tables` (table definitions), `loads` (jobs that populate the warehouse), `queries` (functions
that take a session and a source directory, `sf_dir`, and run an end-to-end job or analytical query) and
`sql` (independent DuckDB SQL reference implementations used by the tests).
"""
