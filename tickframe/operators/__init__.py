"""DataFrame-to-DataFrame operators over series keyed by (venue_id, asset_id)."""
