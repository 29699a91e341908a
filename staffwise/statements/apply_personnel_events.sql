SELECT * FROM ({employee_state})
