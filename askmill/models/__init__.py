"""Text feature extraction and model training.

Only model-sized data, such as a vocabulary or a set of trees, is ever collected to the driver.
"""
