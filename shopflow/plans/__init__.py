"""Whole jobs: table-level queries, the metric refresh, the serving sync and exports."""
