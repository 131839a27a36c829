"""What jobs need from the cluster: a session, shared scratch space, folders and concurrent actions."""
