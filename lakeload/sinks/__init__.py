"""Sinks: files and tables under every save mode, databases, and run audits."""
