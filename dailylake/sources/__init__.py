"""Readers and writers for the inbox, the landing zone, published reports and job state."""
