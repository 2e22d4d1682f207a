"""Sources: landed API pages, a paged list API, and landing folders."""
