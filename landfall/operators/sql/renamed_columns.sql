SELECT
    cicid, i94mode AS i94model, i94addr AS State, i94visa AS visa, visatype AS visa_type, fltno AS flight_number,
    occup AS occupation, insnum AS ins_number
FROM arrivals
