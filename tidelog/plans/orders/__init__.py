"""Order log jobs: publishing, repairing and auditing display orders, and order lifecycles."""
