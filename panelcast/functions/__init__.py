"""Column expressions shared by the operators: numeric guards, the normal
quantile and stamp parsing."""
