SELECT Month, Region, Department, RevenueTarget FROM fact
