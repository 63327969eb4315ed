"""Data quality jobs that report data the layers drop, distort or fail to reject."""
