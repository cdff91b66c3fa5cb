"""The network report: headline metrics and the datasets for its three charts."""
