"""Folders of test tables, below the folder that TEST_DATA_DIR names."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")
