"""Models for feature preprocessing, churn classification and behavioural segmentation."""
