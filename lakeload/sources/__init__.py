"""Scans: files by path, list and layout; tables; databases; file manifests."""
