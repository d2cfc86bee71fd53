"""Transform raw extracts into the facility dimension, the fact tables and linked registry records."""
