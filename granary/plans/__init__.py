"""Multi-step jobs: calendars, the monthly write, publishing, scheduled
refresh and backfill."""
