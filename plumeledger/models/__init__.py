"""Models fitted across facilities. Only parameters, whose count does not grow with the data, are collected to the driver."""
