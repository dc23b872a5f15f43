"""Table, check and report definitions, expressed as lazy DataFrame transformations."""
