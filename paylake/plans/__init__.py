"""Jobs and questions over the payroll data, each a DataFrame transformation."""
