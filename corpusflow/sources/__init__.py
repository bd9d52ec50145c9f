"""Readers for snapshots, ledgers, id lists, JSON dumps and file collections."""
