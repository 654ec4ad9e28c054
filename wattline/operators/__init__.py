"""DataFrame -> DataFrame operators over fleets of meters."""
