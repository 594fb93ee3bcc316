"""Jobs over stored tables: each reads its input folder and returns (or writes) a DataFrame."""
