"""Dashboard queries over the marts: for one site, for all sites, or for a table of requests."""
