"""Shared intermediate plans: cleaned feeds and staff role frames."""
