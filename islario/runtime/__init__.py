"""What jobs need from the cluster: a session, shared folders and a few sizing rules."""
