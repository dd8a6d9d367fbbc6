"""Mergeable trip sketches and graph analytics on the zone network."""
