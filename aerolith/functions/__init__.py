"""Column-to-column rules: text cleaning, clock and timestamp math, numbers and masks."""
