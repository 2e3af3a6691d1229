"""Sinks for catalog tables and hosted warehouse tables, and the protocol for committing loads."""
