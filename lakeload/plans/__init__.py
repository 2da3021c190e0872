"""Job specs: validation and the runner that turns a spec into Spark plans."""
