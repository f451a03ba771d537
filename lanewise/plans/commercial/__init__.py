"""Reports on how shipping affects margin and customer behavior."""
