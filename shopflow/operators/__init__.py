"""DataFrame-to-DataFrame operators: events, metrics, points, panels and merged layers."""
