"""DataFrame-to-DataFrame operators. Fitted steps return small fitted objects
whose ``apply``/``transform`` stays lazy."""
