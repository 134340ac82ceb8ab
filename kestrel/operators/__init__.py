"""DataFrame-to-DataFrame operators; none does I/O or runs an action unless its docstring says so."""
