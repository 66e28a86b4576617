"""Native Column functions and the in-task HTML helper."""
