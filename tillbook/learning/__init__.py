"""Machine learning jobs on order data: forecasting, scoring, segmentation, price estimation and duplicate account detection."""
