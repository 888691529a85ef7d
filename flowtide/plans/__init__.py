"""Report definitions: metrics, series keys and forecast configuration."""
