"""Machine learning jobs on the order history: segmentation, prediction, forecasting and recommendations."""
