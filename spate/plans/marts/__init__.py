"""Reports for analysts and the status dashboard."""
