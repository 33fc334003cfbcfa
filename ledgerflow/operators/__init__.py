"""Table-in, table-out steps.  Each is a plain function usable with
``DataFrame.transform`` and adds no action to the plan."""
