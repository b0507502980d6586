"""Column expressions shared by the layers: text cleaning, typing and geography."""
