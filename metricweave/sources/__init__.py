"""Landing tables: declared schemas, record positions, arrival order and commits."""
