"""Player-game fact table and analytical queries built from basketball box scores."""
