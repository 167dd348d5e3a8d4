"""Current statuses, milestones and timelines derived from the portal's two event histories."""
