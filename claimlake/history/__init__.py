"""Time travel for the claims table: read, compare, clone and restore past versions."""
