"""Models trained on the silver tables: churn, completion, recommendations and segmentation."""
