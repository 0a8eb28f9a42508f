"""DataFrame-to-DataFrame operators: attributes, models, links, blocklist,
statistics, sampling, history and clustering."""
