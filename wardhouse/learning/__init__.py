"""Models trained on historical stays: length of stay, cost, readmission, demand and patient segmentation."""
