"""Audits of the stored layers and market analytics over stored bars."""
