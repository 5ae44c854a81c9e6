"""Job entry points for scheduled and manual runs."""
