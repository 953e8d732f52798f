"""Datasets for the dashboard's maps, plots and summary. Rendering is handled by the front end."""
