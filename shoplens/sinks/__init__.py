"""Writers for topics, archives and serving tables."""
