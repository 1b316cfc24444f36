"""What jobs need from the cluster: a session, a shared folder and small files on it."""
