"""Sources: warehouse tables, captured feed pages and the live paged feed."""
