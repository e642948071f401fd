"""I/O for input tables, published releases, mirrors and working folders."""
