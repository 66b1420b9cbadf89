"""Models trained on warehouse data: merchant categorization, card segmentation and spending forecasts."""
