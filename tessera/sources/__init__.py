"""Readers and writers: text lines, link lists, points, centroids and round snapshots."""
