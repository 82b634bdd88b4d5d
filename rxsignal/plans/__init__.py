"""Jobs: the operators composed into runnable units over a folder of input tables."""
