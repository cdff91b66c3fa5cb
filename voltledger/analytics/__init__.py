"""Analytics beyond the core marts: demand charges, occupancy, trends, stations and drivers."""
