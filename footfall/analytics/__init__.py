"""Session, page, visitor, marketing and merchandise analytics that supplement the dashboard."""
