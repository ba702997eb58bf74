"""The main pipeline: converts wide counts to a cleaned long dataset, then to a warehouse table of death percentages."""
