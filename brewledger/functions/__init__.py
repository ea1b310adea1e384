"""Column-level building blocks: each returns a Column and runs inside codegen."""
